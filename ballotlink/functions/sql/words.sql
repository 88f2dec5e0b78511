regexp_extract_all($1, '[^{white_space}]+')
