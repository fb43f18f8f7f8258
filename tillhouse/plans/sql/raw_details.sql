SELECT * FROM purchase_details
