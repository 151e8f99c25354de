SELECT c_acctbal AS x FROM customer
