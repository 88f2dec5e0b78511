if(a.$1 IS DISTINCT FROM b.$1, '$1', NULL)
