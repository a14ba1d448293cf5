-- Trade rows occurring more than once, with their number of copies.
SELECT change, currency, filingDate, id, isDerivative, name, share, source, symbol, transactionCode,
       transactionDate, transactionPrice, count(*) AS copies
FROM insider_trades
GROUP BY ALL
HAVING count(*) > 1
