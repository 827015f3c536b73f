select * from ({line_key_refresh}) r
