SELECT name, CAST(startyear - birthyear AS INTEGER) AS age FROM shop_employees
