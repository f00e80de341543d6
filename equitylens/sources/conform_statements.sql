-- Active quarterly income and balance rows aligned on ticker, year, quarter.
WITH inc AS (
    SELECT DISTINCT * FROM income_statements WHERE status = 1 AND lengthreport BETWEEN 1 AND 4
), bal AS (
    SELECT DISTINCT * FROM balance_sheets WHERE status = 1 AND lengthreport BETWEEN 1 AND 4
)
SELECT inc.ticker, inc.yearreport AS year, inc.lengthreport AS quarter,
       comtypecode AS company_type, isa3 AS net_sales, isa5 AS gross_profit,
       isa16 AS pretax_profit, isa20 AS net_profit, isb27 AS net_interest_income,
       isb38 AS operating_income, isi64 AS insurance_revenue, isi100 AS financial_profit,
       bsa53 AS total_assets, bsa78 AS equity, bsa80 AS paid_in_capital
FROM inc JOIN bal ON inc.ticker = bal.ticker AND inc.yearreport = bal.yearreport
                 AND inc.lengthreport = bal.lengthreport
