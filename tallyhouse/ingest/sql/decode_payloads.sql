SELECT requested_country, snapshot_date, attempt,
       max(text) FILTER (field_name = 'country') AS country,
       max(${amount(text)}) FILTER (field_name = 'cases') AS cases,
       max(${amount(text)}) FILTER (field_name = 'deaths') AS deaths,
       max(${amount(text)}) FILTER (field_name = 'recovered') AS recovered,
       max(${amount(text)}) FILTER (field_name = 'active') AS active,
       max(${amount(text)}) FILTER (field_name = 'critical') AS critical,
       max(${amount(text)}) FILTER (field_name = 'casesPerOneMillion') AS cases_per_one_million,
       max(${amount(text)}) FILTER (field_name = 'deathsPerOneMillion') AS deaths_per_one_million,
       max(${amount(text)}) FILTER (field_name = 'tests') AS tests,
       max(${amount(text)}) FILTER (field_name = 'testsPerOneMillion') AS tests_per_one_million,
       max(${amount(text)}) FILTER (field_name = 'population') AS population,
       max(${amount(text)}) FILTER (field_name = 'oneCasePerPeople') AS one_case_per_people,
       max(${amount(text)}) FILTER (field_name = 'oneDeathPerPeople') AS one_death_per_people,
       max(${amount(text)}) FILTER (field_name = 'oneTestPerPeople') AS one_test_per_people,
       max(${amount(text)}) FILTER (field_name = 'activePerOneMillion') AS active_per_one_million,
       max(${amount(text)}) FILTER (field_name = 'recoveredPerOneMillion')
           AS recovered_per_one_million
FROM (${json_fields})
ANTI JOIN (${payload_faults}) USING (requested_country, snapshot_date, attempt)
GROUP BY requested_country, snapshot_date, attempt
