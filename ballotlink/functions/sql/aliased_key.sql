{match_key: $1}.regexp_replace('^federalditrict$', 'ditritofederal')
