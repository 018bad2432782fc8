FROM (VALUES (1, 'non_pertinent'), (2, 'substitution_difficile'), (3, 'substitution_possible'))
    AS classes(number, name)
