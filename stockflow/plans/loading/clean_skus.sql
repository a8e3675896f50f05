WITH ${delivered_skus}
SELECT * FROM delivered_skus
