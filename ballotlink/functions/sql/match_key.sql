{folded: lower($1)}
  .replace('s', '').replace('z', '').replace('ll', 'l').replace('nn', 'n')
  .regexp_replace('[{white_space}]', '', 'g')
