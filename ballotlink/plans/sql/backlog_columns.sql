{candidacy_columns}, url
