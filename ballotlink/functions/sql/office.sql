CASE
  WHEN ($1).{tidied} = 'Deputado Federal' THEN 'Deputado'
  WHEN ($1).{tidied} IN ('Deputado Estadual', 'Deputado Distrital', 'Deputado Do Estado')
    THEN 'Deputado do estado'
  WHEN ($1).{tidied} IN ('Governador', 'Governador Do Estado') THEN 'Governador do estado'
  ELSE ($1).{tidied}
END
