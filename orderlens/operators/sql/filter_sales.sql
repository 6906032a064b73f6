SELECT * FROM filt
