[n FOR n IN range(1, 9) IF $1 IS NOT NULL AND (sent IS NULL OR $1[n] IS DISTINCT FROM sent[n])]
