FROM (VALUES (0, 1, 'PERIODIC'), (0, 4, 'TERMINATION'), (0, 7, 'TERMINATION'))
    AS classes(scope, bill_type_id, bill_type_name)
