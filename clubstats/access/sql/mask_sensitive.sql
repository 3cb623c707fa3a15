SELECT sha256('demo-secret:' || member_id) AS member_key,
    sha256('demo-secret:' || nullif(lower(trim(email, ' ')), '')) AS email_key,
    regexp_replace(member_name, '[^ ]', '*', 'g') AS masked_name,
    regexp_replace(phone, '[0-9]', '*', 'g') AS masked_phone,
    year(birth_date)::INT AS birth_year, segment, joined_on
FROM members
