SELECT ts, price_area, spot_price_dkk_mwh, price_dkk_kwh, created_at FROM spot_prices
