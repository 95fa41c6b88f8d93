"""Reference SQL (DuckDB dialect) for the transaction jobs, over the landing tables."""

# The seven signals written directly with interval RANGE frames.
TRANSACTION_FEATURES_SQL = """
SELECT transaction_id, customer_id, account_id, loan_account_id, transaction_type, transaction_mode, amount,
  transaction_date, transaction_timestamp, merchant_category, device_id, channel,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS velocity_1hr,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS velocity_24hr,
  round(amount / nullif(coalesce(avg(amount) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                 RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING), amount), 0), 4)
    AS amount_vs_30d_avg_ratio,
  CASE WHEN device_id IS NULL THEN false
       ELSE transaction_timestamp = min(transaction_timestamp) OVER (PARTITION BY customer_id, device_id) END
    AS is_new_device,
  CASE WHEN merchant_category IS NULL THEN false
       ELSE count(*) OVER (PARTITION BY customer_id, merchant_category ORDER BY transaction_timestamp
                 RANGE BETWEEN INTERVAL 2160 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING) = 0 END
    AS is_new_merchant_category,
  (hour(transaction_timestamp) >= 23 OR hour(transaction_timestamp) <= 4) AS is_night_transaction,
  round((floor(epoch_us(transaction_timestamp) / 1000000)
         - floor(epoch_us(lag(transaction_timestamp) OVER (PARTITION BY customer_id
                                ORDER BY transaction_timestamp, transaction_id)) / 1000000)) / 60.0, 2)
    AS time_since_last_txn_mins,
  is_fraud, fraud_type, fraud_scenario_id, distance_from_home_km
FROM transactions"""

FCT_TRANSACTIONS_SQL = TRANSACTION_FEATURES_SQL
