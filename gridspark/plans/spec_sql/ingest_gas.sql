SELECT date, close_eur_mwh, created_at FROM gas_prices
