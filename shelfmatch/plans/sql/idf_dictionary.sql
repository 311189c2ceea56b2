SELECT token, df, idf FROM dictionary
