SELECT * FROM otb
