PIVOT (SELECT fips, 'rate_' || year AS heading, rate FROM {{county_rates}} WHERE year BETWEEN 1990 AND 2021)
ON heading IN (
    'rate_1990', 'rate_1991', 'rate_1992', 'rate_1993', 'rate_1994', 'rate_1995', 'rate_1996', 'rate_1997',
    'rate_1998', 'rate_1999', 'rate_2000', 'rate_2001', 'rate_2002', 'rate_2003', 'rate_2004', 'rate_2005',
    'rate_2006', 'rate_2007', 'rate_2008', 'rate_2009', 'rate_2010', 'rate_2011', 'rate_2012', 'rate_2013',
    'rate_2014', 'rate_2015', 'rate_2016', 'rate_2017', 'rate_2018', 'rate_2019', 'rate_2020', 'rate_2021'
)
USING max(rate)
GROUP BY fips
