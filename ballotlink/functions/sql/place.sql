{folded: $1}.{tidied}
  .replace(' Do', ' do').replace(' De', ' de').replace('Distrito Federal', 'Federal District')
  .regexp_replace('(?s)^.*Brasil.*$', 'Brasil')
