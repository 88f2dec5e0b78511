list_distinct([$1[start:start + 2] FOR start IN range(1, length($1) - 1)])
