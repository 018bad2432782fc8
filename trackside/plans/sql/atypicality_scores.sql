SELECT id_trajet, family, atypicality FROM ${standard_families}
