-- Chained to a text: trim it and capitalise each word.
regexp_replace('^[{white_space}]+|[{white_space}]+$', '', 'g').lower()
  .regexp_extract_all('[^-{white_space}]+|[-{white_space}]')
  .list_transform(lambda word: upper(word[1]) || word[2:])
  .list_reduce(lambda text, word: text || word, '')
