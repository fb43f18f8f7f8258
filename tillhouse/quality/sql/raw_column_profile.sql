SELECT * FROM {{text_profile: store_purchases}}
UNION ALL SELECT * FROM {{text_profile: online_purchases}}
UNION ALL SELECT * FROM {{text_profile: purchase_details}}
