FROM (VALUES ('old', 1, 'PERIODIC'), ('old', 4, 'TERMINATION'), ('old', 7, 'TERMINATION'),
             ('new', 1, 'PERIODIC'), ('new', 4, 'TERMINATION'), ('new', 7, 'TERMINATION'),
             ('new', 3, 'PERIODIC'))
    AS classes(scope, bill_type_id, bill_type_name)
