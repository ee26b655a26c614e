"""Benchmark passages, encoding, main text, URL rules, pseudonyms and token counts."""

import hashlib
import random
import re

import pytest
import tiktoken

from bourse.llm import byte_pairs, pseudonyms, token_lengths, url_rules
from bourse.llm.benchmark_hits import benchmark_hits
from bourse.llm.main_text import main_text, page_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_benchmark_hits_match_scanning_every_place(spark, docs_of):
    pick = random.Random(3)
    item = pick.choices("abcdefgh", k=25)
    items = [("b1", " ".join(item)), ("b2", "Só few, wörds"), ("b3", None), ("b4", "..."), (None, "a b"), ("b1", "z " * 12)]
    docs = [(1, None), (2, ""), (3, "x " + " ".join(item[3:14]).upper() + " y"), (4, "SÓ FEW wörds; Só few wörds"), (5, "só FEW-wörds"),
            (6, " ".join(item[:9])), (7, "z " * 40), (None, " ".join(item[5:]))]
    docs += [(i, " ".join(pick.choices("abcdefgh", k=60) + item[i % 9:i % 9 + 12])) for i in range(10, 40)]
    windows = [(i, tuple(w[k:k + 10])) for i, t in items if i and (w := words(t)) for k in range(max(1, len(w) - 9))]
    want = set()
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for i, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(i)
        want.add((doc_id, len(own), len(hit), tuple(sorted(found))))
    table = spark.createDataFrame(items, "item_id string, text string")
    for segment_bits in (3, 17):
        got = benchmark_hits(docs_of(docs), table, segment_bits=segment_bits).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got} == want


def test_benchmark_words_near_their_places(spark, docs_of):
    table = spark.createDataFrame([("b", "one two three four five")], "item_id string, text string")
    docs = docs_of([(1, "one two extra three four five"), (2, "one two three four"), (3, "one two a b c d three four five")])
    assert [r.n_hit > 0 for r in benchmark_hits(docs, table, slop=1).orderBy("doc_id").collect()] == [True, False, False]
    assert not any(r.n_hit for r in benchmark_hits(docs, table).collect())


def test_encoding_matches_tiktoken_and_decodes(docs_of, ranks):
    texts = [None, "", " ", "It's 'LL  two\n\n  lines ", "é" * 300 + "ñ🙂‍👩", "a" * 5000, "abc" * 700, "x\x1f\x85\u3000y ٣½", "ngu'i we'd"]
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = docs_of(list(enumerate(texts)))
    got = {r.doc_id: (r.token_ids, bytes(r.data)) for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert got == {i: (own.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.token_ids, bytes(r.data)) for r in byte_pairs.encode(docs, ranks, decoded=True).collect()} == got


def test_main_text_leaves_out_everything_around_the_article(spark):
    html = """<html><body class="login"><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id="main"><article><h1>A &amp; B</h1><p>First <b>bold
      text</b> ends here, with enough words to count.<p>Second&nbsp;paragraph is long as well, and <a href=x>links</a> once.<script>var t="</p>"</script></article>
      <div class="sidebar"><ul><li><a href=1>More</a><li><a href=2>links</a></ul></div><section id="comments"><p>A reader says something long here.</p></section></div>
      <footer>&copy; us</footer></body></html>"""
    text = "A & B First bold text ends here, with enough words to count. Second paragraph is long as well, and links once."
    assert main_text(html) == text
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (2, None, None), (None, "v", "<p>cut <b>off")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in page_texts(pages).collect()) == [("", 0), ("", 0), (text, len(text)), ("cut off", 7)]


def test_main_text_keeps_articles_in_marked_parts():
    text = "A long paragraph of the article, with enough words to count. Another one follows it, just as long as the first was."
    body = "".join(f"<p>{x}.</p>" for x in text[:-1].split(". "))
    for page in (f"<form id=page><label>Find</label><select><option>All</select><button>Go</button><div>{body}</div></form>",
                 f"<div class='has-sidebar'>{body}</div>", f"<div class='wide no-sidebar'>{body}</div><div class=sidebar><p>More to read elsewhere</div>",
                 f"<div class=sidebar><main>{body}</main></div>", f"<div id=banner><div><article>{body}</article></div></div><nav>Home</nav>",
                 f"<article class=social>{body}</article><footer>Us</footer>", f"<div class=related><article class=social>{body}</article></div>",
                 f"<article>{body}</article><div id=comments class=comments-area><article class=comment-body><p>{'A reader says more than that. ' * 9}</article></div>"):
        assert main_text(f"<html><body>{page}</body></html>") == text
    titled = f"<body><header class=header><h1>Site</h1></header><article><header class=header><h1>Title</h1></header>{body}</article></body>"
    assert main_text(titled) == f"Title {text}"
    assert main_text(f"<body><div class=sidebar><h1>Title</h1><article>{body}</article></div></body>") == f"Title {text}"


def test_main_text_keeps_articles_in_several_places():
    first, second = ("<p>" + " ".join(f"{w}{i} of some words." for i in range(9)) + "</p>" for w in ("one", "two"))
    text = " ".join(x[3:-4] for x in (first, second))
    for page in (f"<div>{first}</div><div>{second}</div>", f"<article>{first}</article><article>{second}</article>", f"<div>{first}{first}</div><section><div>{second}</div></section>"):
        want = text if page.count(first) == 1 else f"{first[3:-4]} {text}"
        assert main_text(f"<body><nav><a href=x>Home</a></nav>{page}<footer>f</footer></body>") == want
    assert main_text(f"<body><h1>Title</h1><div>{first}{second}</div></body>") == f"Title {text}"
    links = "<ul>" + "<li><a href=x>Another story of some words</a></li>" * 9 + "</ul>"
    assert main_text(f"<body><div>{first}</div>{links}<div>{second}</div></body>") == text


def test_main_text_leaves_out_forms_adverts_and_hidden_parts():
    body = "".join(f"<p>Sentence {i} of an article about rivers, boats and bridges.</p>" for i in range(6))
    text = " ".join(f"Sentence {i} of an article about rivers, boats and bridges." for i in range(6))
    noise = "<p>Some words that are no part of it, though they are many and dense.</p>"
    around = [f"<form>{noise}<input></form>", f"<div hidden>{noise}</div>", f"<div style='color:red; display: none'>{noise}</div>", f"<article class=comment>{noise}</article>", "<title>No text</title>"]
    around += [f"<div class='{c}'>{noise}</div>" for c in ("ad-container", "adsbygoogle", "newsletter-signup", "user-comments", "cookie-banner-wrapper")]
    for part in around:
        for page in (f"<body>{part}<article>{body}</article></body>", f"<body><article>{body}{part}</article></body>", f"<body><div>{body}</div>{part}</body>"):
            assert main_text(page) == text, page
    assert main_text(f"<form id=all><div>{body}</div></form>") == text
    assert main_text(f"<html><head><title>t</title><meta name=a><p>{text}") == text
    assert main_text(f"<head><style>p</style>{text}") == text


def test_main_text_of_many_unclosed_tags():
    import time
    start = time.perf_counter()
    assert main_text("<div><b>" * 50_000 + "words</i>" * 1000) == "words" * 1000
    assert time.perf_counter() - start < 20


def test_url_rules(spark):
    cases = {
        "http://a.net/x": ("net/", "block"), "https://WWW.Example.net/en/1?q#f": ("example.net/en/", "allow"), "http://example.net/en": ("net/", "block"),
        "http://myexample.com/de/1": (None, "allow"), "http://m.example.com/de/1": ("example.com/de/", "block"), "http://x.org/fr/": ("org/fr/", "allow"),
        "http://x.org/FR/": (None, "allow"), "http://net": (None, "allow"), "http://www.casino-win.example.org/fr/1": ("org/fr/", "allow"),
        "http://www.casino-win.example.org/en/1": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow"), "x://h?a/b": (None, "allow"), "http://example.org/Casino/1": (None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] + [(0, "http://a.net/x", "x")], "page_id long, url string, rule string")
    rows = url_rules.url_verdicts(pages).collect()
    assert len(rows) == len(cases) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == dict(enumerate(cases.values()))
    assert {r.page_id: (r.host, r.path) for r in rows}[1] == ("www.example.net", "/en/1")


def test_pseudonyms_keep_formats_and_can_be_undone():
    # All values are made up for the test.
    text = ("card 4539 5787 6362 1486, other 1234567812345678, IBAN DE89370400440532013000, call +1 (017) 555-7713, at 97.51.17.173, 999.1.1.1, "
            "jo.81@mail7.example.com, born 1984-02-29 or 29.02.1984, not 1983-02-29, v1.2.3, token = \"9c8b45435718dcc700c184a7e303cdc6\"")
    key = b"key of the test"
    new, count = pseudonyms.pseudonymise(text, key)
    assert count == 8 and pseudonyms.pseudonymise(new, key, undo=True) == (text, 8)
    for kept in ("1234567812345678", "999.1.1.1", "1983-02-29", "v1.2.3", "@mail7.example.com"):
        assert kept in new
    for gone in ("1486", "DE8937", "555-7713", "97.51.17.173", "jo.81", "1984"):
        assert gone not in new
    card = re.search(r"card ([\d ]{19})", new)[1].replace(" ", "")
    assert pseudonyms.luhn(card[:-1]) == int(card[-1])
    assert card in pseudonyms.pseudonymise("4539578763621486", key)[0]  # linked across notations
    assert sorted(pseudonyms.permuted(i, 1000, key, "t") for i in range(1000)) == list(range(1000))


def test_pseudonyms_reach_values_far_from_digits():
    # All values are made up for the test.
    key, domain, tail = b"key of the test", "a" * 45 + ".example", "x" * 60
    for text, gone in ((f"{tail} password = CorrectHorseBatteryStaple", "CorrectHorse"), (f"write to jo.smith@{domain}", "jo.smith"), (f"token: abc1{tail}", "xxxxxxxx")):
        new, count = pseudonyms.pseudonymise(text, key)
        assert count == 1 and gone not in new.removeprefix(tail) and pseudonyms.pseudonymise(new, key, undo=True) == (text, 1)


def test_pseudonyms_of_numbers_beside_others():
    # All values are made up for the test.
    key, card, iban = b"key of the test", "4539 5787 6362 1486", "AT61 1904 3002 3457 3201"
    alone = pseudonyms.pseudonymise(card, key)[0]
    for month in range(1, 13):
        text = f"{card} {month:02d}/27"
        assert pseudonyms.pseudonymise(text, key) == (f"{alone} {month:02d}/27", 1)
    for text, count in ((f"{card} 97.51.17.173", 2), (f"{iban} BIC", 1), (f"AB12 3456 7890 {iban}", 1), (f"{card} {card}", 2)):
        new, n = pseudonyms.pseudonymise(text, key)
        assert n == count and not any(part in new for part in (card, iban, "97.51"))
        assert pseudonyms.pseudonymise(new, key, undo=True) == (text, n)
    for number in range(1000, 1300):
        text = f"{number} {card} {number % 1000:03d} {number}"
        new, n = pseudonyms.pseudonymise(text, key)
        assert card not in new and pseudonyms.pseudonymise(new, key, undo=True) == (text, n)


def test_pseudonyms_of_many_forms():
    """Made-up values in the forms that documents write them in; all are replaced, and come back."""
    key = b"k"
    kept = {"(415) 555-0132": r"\(\d{3}\) \d{3}-\d{4}", "+1 415 555 0132": r"\+1 \d{3} \d{3} \d{4}", "+886 2 2345 6789": r"\+886 .*", "+4915123456789": r"\+49\d{11}",
            "12/27/1984": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "1/2/1984": r"\d/\d/\d{4}", "3.11.1999": r"\d\.\d\d\.\d{4}",
            "2001:db8:85a3:0:0:8a2e:370:7334": r"([0-9a-f]{1,4}:){7}[0-9a-f]{4}", "fe80::1ff:fe23:4567:890a": r"[a-f]{2}\d\d::.*",
            "api_key=sk-proj-a1B2c3D4e5F6g7H8": r"api_key=[a-z]{2}-[a-z]{4}-\w{16}", "ghp_16C7e42F292c6912E7710c838347Ae178B4a": r"ghp_\w{36}",
            'password: "hunter2!x@Y"': r'password: "[a-z]{6}\d!.@."'}
    for value, form in kept.items():
        text = f"see {value} here."
        new, n = pseudonyms.pseudonymise(text, key)
        assert n == 1 and new != text and re.fullmatch(f"see {form} here\\.", new), (text, new)
        assert pseudonyms.pseudonymise(new, key, undo=True)[0] == text
    for text in ("a password: something else.", "token = whatever", "the ratio 1:2 at 12:30:45", "31/31/1984 and 30/02/1984", "std::vector a::b"):
        assert pseudonyms.pseudonymise(text, key) == (text, 0)


def test_pseudonyms_of_odd_rows(docs_of):
    rows = pseudonyms.pseudonymised(docs_of([(1, None), (2, ""), (None, "97.51.17.173"), (3, "97.51.17.173")]), "k").collect()
    assert [r.n_replaced for r in rows] == [0, 0, 1, 1] and rows[0].text is None and rows[2].text == rows[3].text != "97.51.17.173"


def test_token_histogram_answers_every_limit(spark, docs_of, ranks):
    pick = random.Random(2)
    lengths = [0, 0, 5000] + [pick.choice([3, 7, 900, 1024, 2047, 2048]) for _ in range(50)]
    table = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in table.collect():
        assert (r.n_docs, r.docs_within, r.tokens_kept) == (lengths.count(r.n_tokens), sum(n <= r.n_tokens for n in lengths), sum(min(n, r.n_tokens) for n in lengths))
    assert token_lengths.tokens_within(table, 1000) == sum(min(n, 1000) for n in lengths)
    assert token_lengths.length_quantile(table, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    counted = token_lengths.encoded_lengths(docs_of([(1, None), (2, "two words")]), ranks, byte_pairs.PATTERN)
    assert [r.n_tokens for r in counted.collect()] == [0, 2]
    assert token_lengths.length_histogram(counted.limit(0)).collect() == []


def test_tokens_of_millions_of_spaces_are_counted(docs_of, ranks):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 150_000
    counted = token_lengths.encoded_lengths(docs_of([(1, text), (2, "a  b")]), ranks, byte_pairs.PATTERN).collect()
    assert [r.n_tokens for r in counted] == [len(byte_pairs.Vocabulary(ranks).encode(t)) for t in (text, "a  b")]


def test_digests_of_tokens_and_benchmark_items(spark, tmp_path, ranks):
    """The job's digests follow from ids, bytes and item ids as plain Python joins them."""
    from bourse.llm import queries
    passage = "Alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [(1, f"so {passage.lower()} and more"), (2, None), (3, "Größe, two words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage), ("a2", f"{passage} lambda"), ("a", "two words"), ("c", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = {i: own.encode_ordinary(t or "") for i, t in rows}
    got = {tuple(r) for r in queries.token_ids(spark, str(tmp_path)).collect()}
    assert got == {(i, len(tokens[i]), sha(" ".join(map(str, tokens[i]))), sha((t or "").encode())) for i, t in rows}
    leaks = {tuple(r) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert leaks == {(1, 13, 10, 2, sha("a2,b"), True), (2, 0, 0, 0, sha(""), False), (3, 3, 2, 1, sha("a"), True)}
