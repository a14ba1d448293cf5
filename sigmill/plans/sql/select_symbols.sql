-- Insider trades of the requested symbols.
SELECT * FROM insider_trades WHERE symbol IN ('QXV', 'ZKW')
