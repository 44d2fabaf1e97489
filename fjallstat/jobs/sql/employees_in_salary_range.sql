SELECT id, name, salary, manager, birthyear, startyear FROM shop_employees WHERE salary BETWEEN 9000 AND 10000
