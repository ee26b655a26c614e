-- Months and season reported on for each filing year, as of 2024-04-30 (day 30 > 15, so months = 4 - 1).
SELECT DISTINCT year,
       CAST(CASE WHEN year < 2024 THEN 12 WHEN year = 2024 THEN 3 END AS INTEGER) AS months,
       CAST(CASE WHEN year < 2024 THEN 4 WHEN year = 2024 THEN floor(3 / 4) END AS INTEGER) AS season
FROM filing_pages
