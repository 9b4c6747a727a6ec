SELECT * FROM {{parsed_csv}} WHERE suffix(url, '.csv')
