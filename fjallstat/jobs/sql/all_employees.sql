SELECT id, name, salary, manager, birthyear, startyear FROM shop_employees
