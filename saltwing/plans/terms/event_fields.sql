-- The 14 fields of an event: place in the line, name, qualifier and document field.
SELECT 'f' AS family, *
FROM (VALUES (1, 'rdf', 'F', 'rdf_name'), (2, 'sn', 'SN', 'sn'), (3, 'optime', 'OT', 'optime'),
             (4, 'eid', 'EI', 'event_id'), (5, 'eventname', 'EN', 'event_name'), (6, 'ts', 'T', 'timestamp'),
             (7, 'dur', 'D', 'duration'), (8, 'exceedance', 'X', 'exceedence'), (9, 'pilot', 'PI', 'pilot_initiated'),
             (10, 'haslds', 'HL', 'has_lds'), (11, 'eventtype', 'ET', 'event_type'),
             (12, 'eventfunc', 'EF', 'event_func'), (13, 'inseridx', 'II', 'insert_idx'),
             (14, 'ldsdata', 'LD', 'lds_data')) AS fields(place, name, qualifier, field)
