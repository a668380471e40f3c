SELECT * FROM otb_latest
