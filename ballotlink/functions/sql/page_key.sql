[split_part(lower({trimmed: $1}), '#', 1).regexp_replace('^(https?://)?(www\.|m\.)?', '')]
  .list_transform(lambda link: [
    rtrim(split_part(link, '?', 1), '/'),
    string_split(regexp_extract(link, '(?s)\?(.*)', 1), '&')
      .list_filter(lambda item: starts_with(item, 'id='))[1]])
  .list_filter(lambda parts: NOT regexp_matches(parts[1], '[{white_space}]')
    AND contains(parts[1], '/') AND contains(split_part(parts[1], '/', 1), '.'))
  .list_transform(lambda parts: concat_ws('?', parts[1], parts[2]))[1]
