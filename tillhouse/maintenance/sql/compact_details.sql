-- Compaction changes no row. Which file holds a row is left out.
SELECT * FROM purchase_details
