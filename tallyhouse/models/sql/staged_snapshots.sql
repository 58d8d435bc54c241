SELECT snapshot_date, country,
       round(cases)::BIGINT AS cases,
       round(deaths)::BIGINT AS deaths,
       round(recovered)::BIGINT AS recovered,
       round(active)::BIGINT AS active,
       round(critical)::BIGINT AS critical,
       round(tests)::BIGINT AS tests,
       round(population)::BIGINT AS population,
       cases_per_one_million, deaths_per_one_million, tests_per_one_million,
       active_per_one_million, recovered_per_one_million,
       round(one_case_per_people)::INTEGER AS one_case_per_people,
       round(one_death_per_people)::INTEGER AS one_death_per_people,
       round(one_test_per_people)::INTEGER AS one_test_per_people
FROM raw_snapshots
