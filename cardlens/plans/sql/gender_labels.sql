-- Gender codes and words, trimmed and compared without case, mapped to Female or Male.
SELECT customer_id,
       CASE WHEN lower(trim(regexp_replace(gender, '^\s+|\s+$', '', 'g'))) IN ('0', 'f', 'female') THEN 'Female'
            WHEN lower(trim(regexp_replace(gender, '^\s+|\s+$', '', 'g'))) IN ('1', 'm', 'male') THEN 'Male' END
         AS gender_label
FROM customer_master
