SELECT max(valor) FROM ${newest_parameters} WHERE codigo = 'taxa_imposto_faturamento'
