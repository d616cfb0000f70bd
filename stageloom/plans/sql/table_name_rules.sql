-- Standard name of every warehouse table under the default rules.
SELECT table_schema, table_name, new_table_name, new_table_name <> table_name AS renamed
FROM (
    SELECT *, list_reduce(
        ['JOB_APPLICATIONS>JOB_APPLICATION', 'JOBS_VIEWS>JOB_VIEW', 'JOBS>JOB', 'LANGUAGES>LANGUAGE',
         'ORDERS>ORDER', 'TRANSACTIONS>TRANSACTION', 'USERS>USER', 'ECRUITER>RECRUITER',
         'RRECRUITER>RECRUITER', '^LOOKUP_>', '_FACT$>', '_FACT_FK$>', '_LOOKUP$>', '_TYPES$>_TYPE',
         '^>', '$>'],
        lambda text, rule: replace(text, split_part(rule, '>', 1), split_part(rule, '>', 2)),
        '^' || table_name || '$') AS new_table_name
    FROM wh_tables
)
