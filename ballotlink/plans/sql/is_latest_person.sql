EXISTS (SELECT 1 FROM {latest_persons} listed WHERE listed.nr_cpf_candidato = $1)
