SELECT nullif(pib, '') AS pib, nullif(naziv, '') AS naziv, nullif(email, '') AS email,
       nullif(telefon, '') AS telefon, nullif(kd, '') AS kd, nullif(prihod, '') AS prihod,
       nullif(broj_zaposlenih, '') AS broj_zaposlenih, nullif(grad, '') AS grad, nullif(web, '') AS web
FROM result_rows
