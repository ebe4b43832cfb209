SELECT price_area, ts, model_version, predicted_price, predicted_at FROM latest_predictions
