-- Reviews per sentiment label.
WITH {labelled}
SELECT label, count(*) AS n FROM labelled GROUP BY label
