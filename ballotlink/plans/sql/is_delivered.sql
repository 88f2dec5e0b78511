EXISTS (SELECT 1 FROM delivered held WHERE held.nr_cpf_candidato = $1)
