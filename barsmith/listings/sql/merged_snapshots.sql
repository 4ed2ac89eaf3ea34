-- One row per ticker and date: each column's greatest value, with empty text as null.
SELECT ticker, snapshot_date,
       max(nullif(COLUMNS('^(name|primary_exchange|type|cik|composite_figi|description)$'), '')),
       max(sic_code) AS sic_code, max(share_class_shares_outstanding) AS shares
FROM tickers
GROUP BY ticker, snapshot_date
