SELECT * FROM store_purchases
