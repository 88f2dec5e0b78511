-- A text after none to all seven steps of the tolerant key.
[
  $1,
  lower($1),
  {folded: lower($1)},
  {folded: lower($1)}.replace('s', ''),
  {folded: lower($1)}.translate('sz', ''),
  {folded: lower($1)}.translate('sz', '').replace('ll', 'l'),
  {folded: lower($1)}.translate('sz', '').replace('ll', 'l').replace('nn', 'n'),
  {match_key: $1}
]
