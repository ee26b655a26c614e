-- Each broker report with the date in the Label_Date span of its date page.
SELECT report_id, symbol,
       CAST(try_strptime(trim(regexp_extract(date_page, '<span[^>]*id="Label_Date"[^>]*>([^<]*)</span>', 1)),
                         '%Y/%m/%d') AS DATE) AS trade_date
FROM broker_reports
