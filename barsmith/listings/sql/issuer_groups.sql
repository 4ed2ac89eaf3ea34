WITH RECURSIVE held AS (
    SELECT DISTINCT ticker, nullif(cik, '') AS cik, nullif(composite_figi, '') AS figi FROM tickers
), links AS (
    SELECT DISTINCT one.ticker AS a, other.ticker AS b
    FROM held AS one JOIN held AS other ON one.cik = other.cik OR one.figi = other.figi
), reached AS (
    SELECT ticker, ticker AS member FROM held
    UNION
    SELECT ticker, b FROM reached JOIN links ON a = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
