SELECT * FROM loaded_surveys
