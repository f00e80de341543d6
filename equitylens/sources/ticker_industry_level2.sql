-- Each company's industry and its level-2 ancestor from the paths.
SELECT o.ticker, o.comtypecode, o.icbcode, i.icblevel,
       split_part(i.icbcodepath, '/', 2) AS l2_code,
       split_part(i.icbnamepath, '/', 2) AS l2_name
FROM organizations o JOIN icb_industries i ON o.icbcode = i.icbcode
