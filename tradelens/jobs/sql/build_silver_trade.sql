{{silver_trade}}
