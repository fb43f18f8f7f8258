SELECT CAST(COLUMNS(* EXCLUDE (received_at)) AS VARCHAR), received_at FROM online_purchases
