SELECT unnest([
    'Customer', 'Address', 'CustomerAddress', 'Product', 'ProductCategory', 'ProductModel',
    'ProductDescription', 'ProductModelProductDescription', 'SalesOrderHeader', 'SalesOrderDetail'
]) AS table_name
