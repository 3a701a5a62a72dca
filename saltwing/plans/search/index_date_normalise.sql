SELECT * FROM normalised_dates
