SELECT DISTINCT kind, identifier, holders FROM cadet_identifiers WHERE holders > 20
