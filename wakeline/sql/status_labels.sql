-- Navigational status codes as the dashboard spells them.
SELECT * FROM (VALUES
    (0, 'Under way using engine'), (1, 'At anchor'), (2, 'Not under command'), (3, 'Restricted manoeuverability'),
    (4, 'Constrained by her draught'), (5, 'Moored'), (6, 'Aground'), (7, 'Engaged in Fishing'), (8, 'Under way sailing'),
    (14, 'AIS-SART is active')) codes(code, label)
