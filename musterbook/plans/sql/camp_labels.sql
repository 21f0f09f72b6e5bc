-- Camp types and locations by each of their recognized spellings. The standard label comes first in its list.
SELECT column_name, upper(unnest(names)) AS spelling, names[1] AS label
FROM (
    SELECT 'camp_type' AS column_name, unnest([
        ['CATC', 'CAT Camp'], ['NIC'], ['TSC'], ['Army Attachment', 'Army Att.'], ['ALC'],
        ['RDC', 'Republic Day Camp'], ['EBSB']
    ]) AS names
    UNION ALL
    SELECT 'camp_location', unnest([
        ['Delhi', 'Dehli'], ['Rajasthan', 'Rajastan'], ['Kerala', 'Kerla'], ['Punjab', 'Punjaab'],
        ['Himachal Pradesh', 'Himachal Prdesh'], ['Uttarakhand', 'Utrakhand'], ['Assam', 'Asam']
    ])
)
