SELECT dict_name, term, english FROM dictionary
