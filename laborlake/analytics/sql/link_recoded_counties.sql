WITH RECURSIVE labels AS (
    SELECT DISTINCT fips, county_state FROM raw_employment WHERE fips IS NOT NULL AND regexp_matches(county_state, ', [A-Z][A-Z]$')
), links AS (
    SELECT DISTINCT one.fips AS here, other.fips AS there FROM labels one JOIN labels other USING (county_state)
), reachable(fips, reached) AS (
    SELECT DISTINCT fips, fips FROM raw_employment WHERE fips IS NOT NULL
    UNION
    SELECT fips, there FROM reachable JOIN links ON here = reached
)
SELECT fips, min(reached) AS county_id, count(*) AS code_count FROM reachable GROUP BY fips
