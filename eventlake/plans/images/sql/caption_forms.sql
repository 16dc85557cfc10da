-- The five sentence forms, by the first eight hexadecimal digits of the event id's MD5, modulo 5.
SELECT * FROM (VALUES
    (0, 'This upload shows {0} (confidence: {1}%).'),
    (1, 'Best match for the new picture: {0}, scored at {1}%.'),
    (2, 'Just in: {0}. The model gives it {1}%.'),
    (3, 'At {1}%, the top pick is {0}.'),
    (4, 'Tagged as {0} with a {1}% score.')
) AS forms (template_no, form)
