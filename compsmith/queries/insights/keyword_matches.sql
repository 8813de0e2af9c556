-- Every known name with the groups whose keywords it holds, in order of precedence.
SELECT sub_vertical,
       [rule[1] FOR rule IN [
           ('Technology', ['saas', 'software', 'digital-media', 'gaming', 'ecommerce', '-it',
                           'healthtech', 'it-services']),
           ('Healthcare', ['health', 'medical', 'dental', 'pharmacy', 'therapy', 'veterinary',
                           'mental', 'surgery', 'hospice', 'laboratory']),
           ('Energy', ['oil-gas', 'electrical-utility', 'energy']),
           ('Industrial', ['aerospace', 'industrial', 'metal-fabrication', 'packaging', 'plastics',
                           'auto-parts', 'specialty-contractor', 'freight', 'trucking',
                           'wholesale-distribution', 'electronics']),
           ('Consumer', ['apparel', 'consumer-products', 'food', 'beverage', 'restaurant',
                         'specialty-retail', 'auto-dealership']),
           ('Professional Services', ['consulting', 'advertising-agency', 'radio-television']),
           ('Financial', ['financial', 'bank', 'insurance'])
       ] IF list_bool_or([contains(sub_vertical, word) FOR word IN rule[2]])] AS matches
FROM (SELECT sub_vertical FROM staged_cells UNION SELECT sub_vertical FROM dim_industry)
