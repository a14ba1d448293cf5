-- Insider trades without those priced at exactly zero; a missing price stays.
SELECT * FROM insider_trades WHERE transactionPrice IS NULL OR transactionPrice <> 0
