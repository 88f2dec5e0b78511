WITH contests AS (
  SELECT *,
    count(*) OVER (PARTITION BY slot, quarantined) = 1
      OR contains(nome_urna, 'D''ULM')
      OR row_number() OVER (
        PARTITION BY slot, quarantined, nome_urna
        ORDER BY source_rank DESC, source_id DESC, record_no DESC
      ) > 1 AS stays
  FROM {slotted_rows}
)
SELECT source_rank, source_id, record_no,
  CASE
    WHEN quarantined THEN 'quarantined'
    WHEN NOT EXISTS (
      SELECT 1 FROM {registry_prepare}
      WHERE snapshot_label = '0309' AND slot IS NOT DISTINCT FROM [nr_candidato, place, office])
      THEN 'no_person'
    WHEN count(*) FILTER (stays) OVER (PARTITION BY slot, quarantined) <> 1 THEN 'undecided'
    WHEN stays THEN 'delivered'
    ELSE 'beaten'
  END AS fate
FROM contests
