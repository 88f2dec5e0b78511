SELECT * FROM registry
WHERE ds_situacao_candidatura <> 'INAPTO'
  AND NOT contains(ds_cargo, 'SUPLENTE')
  AND ds_cargo <> 'VICE-GOVERNADOR'
