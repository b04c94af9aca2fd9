WITH counts AS {{county_counts}}
SELECT own.fips, own.year, own.labor_force, own.unemployed,
       own.labor_force - earlier.labor_force AS labor_force_change, own.unemployed - earlier.unemployed AS unemployed_change,
       100 * labor_force_change::DOUBLE / earlier.labor_force AS labor_force_growth_pct
FROM counts own
LEFT JOIN counts earlier ON earlier.fips = own.fips AND earlier.year = own.year::BIGINT - 1
